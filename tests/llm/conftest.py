import pytest

from emberline.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    neighbourhoods,
    shuffles,
)


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch, configure) -> None:
    """Lower the size thresholds so small inputs use the join and blocking strategies meant for large inputs."""
    monkeypatch.setattr(shuffles, "BROADCAST_ROWS", 20)
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", 0)
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 8)
    monkeypatch.setattr(neighbourhoods, "MOST_COMPARISONS", 12)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def copies(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the number of rows that each ``neighbourhoods._visited`` call replicates to host blocks."""
    row_counts = []
    original_visited = neighbourhoods._visited

    def spy_visited(*args):
        replicated_df = original_visited(*args)
        row_counts.append(replicated_df.count())
        return replicated_df

    monkeypatch.setattr(neighbourhoods, "_visited", spy_visited)
    return row_counts
