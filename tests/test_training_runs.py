"""The status of training runs does not depend on how their log arrives."""

import math

from trove.streaming import messages as stream
from trove.streaming import training_runs

SCHEMA = "log_id long, run_id string, optimizer string, epoch int, batch int, loss double"


def test_status_follows_a_log_in_any_order_and_across_restarts(spark, tmp_path):
    # a made-up log: run a diverges twice, run b has two equally good epochs, run c never has a finite loss
    log = [(100 * e + b, "a", "SGD", e, b, 1.0 / (e + 1) + b) for e in range(4) for b in range(3)]
    log[7] = (*log[7][:5], math.inf)
    log[11] = (*log[11][:5], math.nan)
    log += [(1000 + e, "b", "adam", e, 0, [2.0, 1.0, 1.0][e]) for e in range(3)] + [(2000, "c", "adam", 0, 5, -math.inf)]
    expected = [("a", "sgd", 3, 2, 12, 1, 1.5, 2, 1), ("b", "adam", 2, 0, 3, 1, 1.0, None, None), ("c", "adam", 0, 5, 1, None, None, 0, 5)]
    for run, order in enumerate((log, log[::-1])):
        src, base = str(tmp_path / f"src{run}"), str(tmp_path / f"run{run}")
        for part in range(3):
            rows = order[part * 6:part * 6 + 6] + order[:2]
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{src}/part{part}")
            training_runs.watch_runs(stream.message_stream(spark, f"{src}/*", 1), f"{base}/t", f"{base}/c").awaitTermination()
        status = training_runs.run_status(spark.read.parquet(f"{base}/t"))
        assert sorted(map(tuple, status.collect())) == expected
