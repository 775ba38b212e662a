"""Prepare crawled archives for a cluster from the command line.

``spark-submit prepare_archives.py [--format FORMAT] [--files N] OUTPUT INPUT...``
reads all inputs as one archive, spreads its records evenly over N files (101) in
OUTPUT/archive and writes a line for each distinct block of these, its hash and recomputed Merkle
root, to OUTPUT/summaries. FORMAT is ``sequencefile`` (default) or ``parquet``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.functions.codec import hex_str
from blockframes.operators.decode import decode_records
from blockframes.plans.chain import spread
from blockframes.plans.jobs import run_rebalance, run_summaries
from blockframes.session import configure, settle
from blockframes.sources.warehouse import read_archives


def prepare_archives(spark: SparkSession, inputs: list[str], output: str, fmt: str = "sequencefile", n_files: int = 101) -> DataFrame:
    """Spread and summarise archives; returns ``block_hash, computed_merkle_root, n_records`` of the files written.

    Every record is carried over as it is, valid or not. ``n_records`` counts a block's valid copies; where
    they hold different transactions, the root is that of the record with the smallest digest.
    """
    written = run_rebalance(read_archives(spark, inputs, fmt), f"{output}/archive", n_files, fmt)
    blocks = settle(decode_records(spread(spark, written), include_scripts=False).where("valid").groupBy("block_hash")
                    .agg(F.min_by("computed_merkle_root", "record_sha256").alias("computed_merkle_root"),
                         F.count(F.lit(1)).alias("n_records")), "summaries")
    run_summaries(blocks, f"{output}/summaries")
    return blocks.withColumns({c: hex_str(c) for c in ("block_hash", "computed_merkle_root")})


def main() -> None:
    parser = argparse.ArgumentParser(description="Spread archives over files and summarise their blocks.")
    parser.add_argument("output")
    parser.add_argument("inputs", nargs="+")
    parser.add_argument("--format", default="sequencefile", choices=["parquet", "sequencefile"])
    parser.add_argument("--files", type=int, default=101)
    given = parser.parse_args()
    spark = configure(SparkSession.builder.appName("prepare archives")).getOrCreate()
    blocks = prepare_archives(spark, given.inputs, given.output, given.format, given.files)
    print(f"{blocks.count()} distinct blocks summarised")


if __name__ == "__main__":
    main()
