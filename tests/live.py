"""Helpers for running streaming jobs incrementally in tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from tests.comparison import to_sorted_rows
from tests.shops import add_rows, write_shop
from tillwatch.catalog import LIVE_JOBS, LIVE_TABLES
from tillwatch.sources.feeds import Subscription
from tillwatch.streaming.runner import LiveSettings


def make_drain_settings(
    source: str, folder: Path, topics: str = "*", start: str = "earliest", **settings
) -> LiveSettings:
    return LiveSettings(
        Subscription(source, topics, "test", start),
        str(folder / "live"),
        drain=True,
        **settings,
    )


def delete_last_commit(settings: LiveSettings, job: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(
        settings.target,
        "_progress",
        job,
        settings.subscription.consumer,
        "checkpoint",
        "commits",
    )
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class LiveJobHarness:
    """Run a streaming job against an isolated shop dataset, restarting it for each batch of messages."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        job: str,
        tables: dict | None = None,
        **settings,
    ):
        self.spark, self.job = spark, job
        self.source = write_shop(folder / "shop", **(tables or {}))
        self.settings = make_drain_settings(self.source, folder, **settings)
        self.progress = []

    def deliver(self, feed: str, *messages: tuple) -> None:
        add_rows(self.source, f"{feed}_messages", messages)
        query = LIVE_JOBS[self.job](self.spark, self.settings)
        query.awaitTermination()
        self.progress += query.recentProgress

    def rows(self, table: str, *columns: str) -> list[tuple]:
        table_spec = LIVE_TABLES[table]
        return to_sorted_rows(
            table_spec.read(self.spark, self.settings.target).select(
                *(columns or table_spec.columns)
            )
        )
