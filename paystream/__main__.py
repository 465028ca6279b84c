"""Command line: run streaming jobs over a folder of logs.

    python -m paystream --source /data/logs --out /data/out            # the flagship join
    python -m paystream --source /data/logs --out /data/out --jobs high_value,rounded
    python -m paystream ... --continuous                               # keep running

Without ``--jobs`` only the Fischer join runs; other jobs are switched on
by name.  Each job keeps its checkpoint under ``--out/<job>``, so a rerun
resumes where the last run stopped.
"""

from __future__ import annotations

import argparse
import logging

from paystream.session import build_session
from paystream.streaming import jobs
from paystream.streaming.no_grace import no_grace_stream_job
from paystream.streaming.table_join import run_customer_overview, run_table_join

JOBS = {
    "fischer_join": lambda s, src, out, **kw: run_table_join(s, src, out, "Fischer", **kw),
    "payment_account_join": lambda s, src, out, **kw: run_table_join(s, src, out, None, **kw),
    "customer_overview": run_customer_overview,
    "high_value": jobs.high_value_stream_job,
    "rounded": jobs.rounded_stream_job,
    "branches": jobs.branch_stream_job,
    "fan_out": jobs.fan_out_stream_job,
    "rekeyed": jobs.rekeyed_stream_job,
    "validated": jobs.validated_stream_job,
    "flow_metrics": jobs.flow_metrics_stream_job,
    "card_type_counts": jobs.card_type_count_stream_job,
    "card_type_totals": jobs.card_type_total_stream_job,
    "account_totals": jobs.account_total_stream_job,
    "minute_counts": jobs.minute_count_stream_job,
    "minute_counts_watermark": jobs.watermark_minute_stream_job,
    "minute_counts_no_grace": no_grace_stream_job,
    "recent_counts": jobs.recent_count_stream_job,
    "interval_join": jobs.interval_join_stream_job,
    "account_table": jobs.account_table_stream_job,
    "message_consumer": jobs.message_consumer_stream_job,
    "message_producer": jobs.message_producer_stream_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paystream", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="output and checkpoint folder")
    parser.add_argument("--jobs", default="fischer_join", help=f"comma list of {sorted(JOBS)}")
    parser.add_argument("--master", default=None)
    parser.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(args.master)
    for name in args.jobs.split(","):
        kwargs = {} if not args.continuous else {"available_now": False}
        JOBS[name](spark, args.source, f"{args.out.rstrip('/')}/{name}", **kwargs)
    if args.continuous:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
