"""Load orchestration: step ordering, write sequencing and recovery from interrupted runs."""
