import pytest


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan
