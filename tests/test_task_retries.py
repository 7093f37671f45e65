"""Jobs give the same result when tasks fail and are retried.

A separate Spark application with task retries enabled (``local[4,3]``) reads the input
through a fault injector that fails the first attempt of one partition in every stage;
the results must equal an undisturbed run.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, sys.argv[1])
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    from salesmart.operators import sales
    from salesmart.operators.keys import assign_dense_ids
    from salesmart.sources.tables import read_table

    def fail_first_attempt(batches):
        ctx = TaskContext.get()
        if ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
            raise RuntimeError("injected task failure")
        yield from batches

    def faulty(df):
        return df.repartition(4).mapInPandas(fail_first_attempt, df.schema)

    tables = sys.argv[2]
    t = {n: read_table(spark, tables, n) for n in ("car_orders", "order_lines", "vehicles", "stock_levels", "shopper_addresses")}

    def report(f):
        return sorted(tuple(r) for r in sales.daily_gross_revenue(
            f(t["car_orders"]), f(t["order_lines"]), t["vehicles"], t["stock_levels"], "2023-06-30").collect())

    def dense(f):
        return sorted(tuple(r) for r in assign_dense_ids(f(t["shopper_addresses"]), "id", 1000).collect())

    same = lambda df: df.repartition(4)
    assert report(faulty) == report(same), "report differs after retries"
    assert dense(faulty) == dense(same), "dense ids differ after retries"
    print("retries-ok")
    """
)


def test_results_survive_task_failures():
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, ROOT, tables], capture_output=True, text=True, timeout=600
    )
    assert "retries-ok" in done.stdout, done.stdout[-2000:] + done.stderr[-4000:]
