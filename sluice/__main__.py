"""Command line: ``spark-submit`` or ``python -m sluice ROOT [STEP]``.

The warehouse's URL and connection properties come from the environment variables WAREHOUSE_URL,
WAREHOUSE_USER, WAREHOUSE_PASSWORD and WAREHOUSE_DRIVER; without a URL, no warehouse is loaded.
"""

import argparse
import logging
import os

from pyspark.sql import SparkSession

from sluice.plans import jobs
from sluice.sinks.jdbc import Warehouse


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description="Refresh the zones under a root folder.")
    parser.add_argument("root", help="folder that holds raw-data/")
    parser.add_argument("step", nargs="?", default="refresh", choices=list(jobs.STEPS))
    given = parser.parse_args(args)
    logging.basicConfig(level=logging.INFO)
    logging.getLogger("py4j").setLevel(logging.WARNING)
    url = os.environ.get("WAREHOUSE_URL")
    settings = {name: os.environ.get(f"WAREHOUSE_{name.upper()}") for name in ("user", "password", "driver")}
    warehouse = Warehouse(url, {k: v for k, v in settings.items() if v}) if url else None
    spark = SparkSession.builder.appName(f"sluice {given.step}").getOrCreate()
    print(jobs.run_step(spark, given.root, given.step, warehouse))


if __name__ == "__main__":
    main()
