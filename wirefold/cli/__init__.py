"""The ``wirefold`` command-line interface."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from wirefold.cli import analysis, queries, streams, upkeep

logger = logging.getLogger(__name__)


def _create_spark_session(command: str) -> SparkSession:
    """Create a session with a Hive metastore so that tables and views persist after the command exits."""
    return (
        SparkSession.builder.appName(f"wirefold {command}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Expire cached metadata so long-running jobs pick up files that other jobs add to a table.
        .config("spark.sql.metadataCacheTTLSeconds", "60")
        .enableHiveSupport()
        .getOrCreate()
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="wirefold", description="Packet traffic analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (streams, upkeep, analysis, queries):
        module.register(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wirefold").setLevel(logging.INFO)
    try:
        args.run(spark or _create_spark_session(args.command), args)
    except StreamingQueryException as exc:
        logger.error("%s failed: %s", args.command, exc)
        return 1
    except KeyboardInterrupt:
        logger.info("%s was interrupted; run it again to resume", args.command)
        return 130
    return 0
