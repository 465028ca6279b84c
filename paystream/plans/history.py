"""What was known when: account history, daily closes, net changes of the join, and lateness of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.operators.history import newest_at, periods
from paystream.operators.ordered import ROWS_PER_RANGE, running_aggregates
from paystream.operators.records import unique_records
from paystream.plans.joins import JOINED_COLUMNS
from paystream.sources.logs import read_table

ACCOUNT_VALUES = ["surname", "lastname", "street", "city"]


def arrived(log: DataFrame, arrivals: DataFrame, log_name: str) -> DataFrame:
    """The records of a log with ``arrived_ts``; copies count once, records without an arrival are left out.

    Both sides are dealt by position first, so that dropping copies and joining share one shuffle.
    """
    when = unique_records(arrivals.where(F.col("log_name") == log_name).select(
        F.col("log_partition").alias("_part"), F.col("log_offset").alias("_offset"), "arrived_ts").repartition("_part", "_offset"))
    here = (F.col("log_partition") == F.col("_part")) & (F.col("log_offset") == F.col("_offset"))
    return unique_records(log.repartition("log_partition", "log_offset")).join(when, here).drop("_part", "_offset")


def _arrived_by_day(spark: SparkSession, folder: str, name: str, columns: list[str | Column]) -> DataFrame:
    """The newest version of every key, the first of ``columns``, on each day on which one arrived.

    Times of arrival are cut to days before they are shuffled.
    """
    log = read_table(spark, folder, name).select(*columns, "log_partition", "log_offset", "deleted")
    arrivals = read_table(spark, folder, "log_arrivals").withColumn("arrived_ts", F.to_date("arrived_ts"))
    rows = arrived(log, arrivals, name).withColumnRenamed("arrived_ts", "day")
    return newest_at(rows.drop("log_partition"), columns[0], "day")


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which name and address each customer had at which time, by the times of the account records."""
    log = read_table(spark, folder, "account_updates").select("account_id", "event_ts", *ACCOUNT_VALUES, "log_offset", "deleted")
    return periods(newest_at(log, "account_id", "event_ts"), "account_id", "event_ts", ACCOUNT_VALUES, ~F.col("deleted"))


def fischer_join_daily_changes(spark: SparkSession, folder: str, lastname: str = "Fischer") -> DataFrame:
    """Net changes of the last-name join from one arrival day to the next, one per payment and day.

    Payments and accounts become periods in days, and the periods are joined.
    A row appears where a joined period begins or changes, and where one ends
    without another; applying the rows up to any day gives that day's join.
    """
    payment_values = ["account_id", "card_number", "card_type", "amount"]
    pays = periods(_arrived_by_day(spark, folder, "card_payments", ["payment_id", *payment_values]),
                   "payment_id", "day", payment_values, ~F.col("deleted"))
    named = ~F.col("deleted") & F.coalesce(F.col("lastname") == lastname, F.lit(False))
    accounts = periods(_arrived_by_day(spark, folder, "account_updates", ["account_id", *ACCOUNT_VALUES]),
                       "account_id", "day", ACCOUNT_VALUES, named).select(
        F.col("account_id").alias("accountId"), *ACCOUNT_VALUES, F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    meet = ((F.col("account_id") == F.col("accountId"))
            & (F.col("_to").isNull() | (F.col("valid_from") < F.col("_to")))
            & (F.col("valid_to").isNull() | (F.col("_from") < F.col("valid_to"))))
    joined = pays.join(accounts, meet).select(
        "accountId", *ACCOUNT_VALUES, F.col("payment_id").alias("transactionId"), F.col("card_number").alias("cardNumber"),
        F.col("card_type").alias("cardType"), "amount", F.greatest("valid_from", "_from").alias("start"),
        F.least("valid_to", "_to").alias("end"))
    of_payment = Window.partitionBy("transactionId").orderBy("start")
    seen = joined.withColumn("next_start", F.lead("start").over(of_payment))
    ends = F.col("end").isNotNull() & ~F.col("end").eqNullSafe(F.col("next_start"))
    # Both changes come from one row, so that the join runs once.
    changes = F.array(F.struct(F.col("start").alias("day"), F.lit("upsert").alias("op")),
                      F.when(ends, F.struct(F.col("end").alias("day"), F.lit("delete").alias("op"))))
    held = [F.col(c) if c == "transactionId" else F.when(F.col("change.op") == "upsert", F.col(c)).alias(c) for c in JOINED_COLUMNS]
    return seen.withColumn("change", F.explode(changes)).where("change is not null").select(
        F.col("change.day").cast("timestamp").alias("batch_start"), "change.op", *held)


def daily_turnover_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's turnover at every daily close that changed it.

    Payments with the same day, first close and last close are summed once; a
    close adds up those sums, so an amount that was corrected leaves no trace.
    """
    versions = _arrived_by_day(spark, folder, "card_payments", ["payment_id", F.to_date("event_ts").alias("payment_day"), "amount"])
    standing = periods(versions, "payment_id", "day", ["payment_day", "amount"], ~F.col("deleted"))
    sums = standing.groupBy("payment_day", "valid_from", "valid_to").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    # Every sum is set against all closes of its day, so that a close after which no payment stands is there too.
    of_day = Window.partitionBy("payment_day")
    closes = F.array_union(F.collect_set("valid_from").over(of_day), F.collect_set("valid_to").over(of_day))
    open_then = (F.col("payment_day").isNotNull() & (F.col("valid_from") <= F.col("closed_day"))
                 & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("closed_day"))))
    each = sums.withColumn("closes", closes).withColumn("closed_day", F.explode("closes"))
    return each.groupBy("payment_day", "closed_day").agg(
        F.coalesce(F.sum(F.when(open_then, F.col("n"))), F.lit(0)).cast("bigint").alias("payment_count"),
        (F.lit(0.0) + F.coalesce(F.sum(F.when(open_then, F.col("total"))), F.lit(0.0))).alias("total_amount"))


def lateness(records: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds ``lateness_ms``: how far a record lies behind the newest one of its log that arrived earlier.

    ``records`` has ``log_name``, ``event_ts`` and ``arrived_ts``.
    """
    moments = records.groupBy("log_name", "arrived_ts").agg(F.max(F.unix_micros("event_ts")).alias("_newest"))
    clock = running_aggregates(moments, ["log_name"], ["arrived_ts"], {"_clock": ("max", "_newest")}, inclusive=False,
                               rows_per_range=rows_per_range).drop("_newest")
    behind = F.floor((F.col("_clock") - F.unix_micros("event_ts")) / 1000)
    return records.join(clock, ["log_name", "arrived_ts"]).withColumn(
        "lateness_ms", F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)).cast("bigint")).drop("_clock")


def record_lateness_report(spark: SparkSession, folder: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """How late the records of both logs arrive, per day: what a window or a stream join has to wait for."""
    arrivals = read_table(spark, folder, "log_arrivals")
    logs = [arrived(read_table(spark, folder, name).select("log_partition", "log_offset", "event_ts"), arrivals, name)
            .select(F.lit(name).alias("log_name"), "event_ts", "arrived_ts") for name in ("card_payments", "account_updates")]
    day = F.to_date("arrived_ts").alias("arrival_day")
    counts = lateness(logs[0].union(logs[1]), rows_per_range).groupBy("log_name", day, "lateness_ms").agg(F.count("*").alias("n"))
    so_far = running_aggregates(counts, ["log_name", "arrival_day"], ["lateness_ms"], {"_so_far": ("sum", "n")},
                                rows_per_range=rows_per_range)
    totals = counts.groupBy("log_name", "arrival_day").agg(
        F.sum("n").alias("record_count"), F.sum(F.when(F.col("lateness_ms") > 0, F.col("n")).otherwise(0)).alias("late_count"),
        F.max("lateness_ms").alias("max_lateness_ms"))
    enough = F.when(F.col("_so_far") * 100 >= F.col("record_count") * 99, F.col("lateness_ms"))
    return so_far.join(totals, ["log_name", "arrival_day"]).groupBy(
        "log_name", "arrival_day", "record_count", "late_count", "max_lateness_ms").agg(F.min(enough).alias("p99_lateness_ms")).select(
        "log_name", "arrival_day", "record_count", "late_count", "p99_lateness_ms", "max_lateness_ms")


# Reference SQL (DuckDB, over views named like the tables).

ACCOUNT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM account_updates QUALIFY row_number() OVER (PARTITION BY account_id, event_ts ORDER BY log_offset DESC) = 1),
s AS (SELECT *, row(surname, lastname, street, city, deleted) AS now, lag(row(surname, lastname, street, city, deleted)) OVER w AS before,
             row_number() OVER w AS nth FROM v WINDOW w AS (PARTITION BY account_id ORDER BY event_ts)),
p AS (SELECT *, lead(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts) AS valid_to
      FROM s WHERE nth = 1 OR now IS DISTINCT FROM before)
SELECT account_id, surname, lastname, street, city, event_ts AS valid_from, valid_to FROM p WHERE NOT deleted
"""

_DAYS = """
WITH arrived AS (SELECT DISTINCT * FROM log_arrivals),
days AS (SELECT DISTINCT CAST(arrived_ts AS DATE) AS day FROM arrived),
pv AS (SELECT DISTINCT p.*, CAST(arrived_ts AS DATE) AS day FROM card_payments p JOIN arrived l
       ON log_name = 'card_payments' AND l.log_partition = p.log_partition AND l.log_offset = p.log_offset),
ps AS (SELECT days.day AS upto, pv.* FROM days JOIN pv ON pv.day <= days.day
       QUALIFY row_number() OVER (PARTITION BY upto, payment_id ORDER BY log_offset DESC) = 1)
"""

#: Builds the whole join of every day and compares it with that of the day before.
FISCHER_JOIN_DAILY_CHANGES_SQL = _DAYS + """,
av AS (SELECT DISTINCT a.*, CAST(arrived_ts AS DATE) AS day FROM account_updates a JOIN arrived l
       ON log_name = 'account_updates' AND l.log_partition = a.log_partition AND l.log_offset = a.log_offset),
ac AS (SELECT days.day AS upto, av.* FROM days JOIN av ON av.day <= days.day
       QUALIFY row_number() OVER (PARTITION BY upto, account_id ORDER BY log_offset DESC) = 1),
j AS (SELECT ps.upto, ac.account_id AS "accountId", surname, lastname, street, city, payment_id AS "transactionId",
             card_number AS "cardNumber", card_type AS "cardType", amount
      FROM ps JOIN ac ON ps.upto = ac.upto AND ps.account_id = ac.account_id
      WHERE NOT ps.deleted AND NOT ac.deleted AND lastname = 'Fischer'),
d AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM days),
o AS (SELECT next_day AS upto, j.* EXCLUDE upto FROM j JOIN d ON j.upto = d.day WHERE next_day IS NOT NULL)
SELECT CAST(coalesce(j.upto, o.upto) AS TIMESTAMP) AS batch_start, CASE WHEN j.upto IS NULL THEN 'delete' ELSE 'upsert' END AS op,
       j."accountId", j.surname, j.lastname, j.street, j.city, coalesce(j."transactionId", o."transactionId") AS "transactionId",
       j."cardNumber", j."cardType", j.amount
FROM j FULL JOIN o ON j.upto = o.upto AND j."transactionId" = o."transactionId"
WHERE j.upto IS NULL OR o.upto IS NULL OR (j."accountId", j.surname, j.lastname, j.street, j.city, j."cardNumber", j."cardType", j.amount)
      IS DISTINCT FROM (o."accountId", o.surname, o.lastname, o.street, o.city, o."cardNumber", o."cardType", o.amount)
"""

DAILY_TURNOVER_RESTATEMENTS_SQL = _DAYS + """,
s AS (SELECT upto, payment_id, CAST(event_ts AS DATE) AS payment_day, amount FROM ps WHERE NOT deleted),
d AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM days),
o AS (SELECT next_day AS upto, s.* EXCLUDE upto FROM s JOIN d ON s.upto = d.day WHERE next_day IS NOT NULL),
c AS (SELECT DISTINCT coalesce(s.payment_day, o.payment_day) AS payment_day, coalesce(s.upto, o.upto) AS upto
      FROM s FULL JOIN o ON s.upto = o.upto AND s.payment_id = o.payment_id AND s.payment_day = o.payment_day
      WHERE s.upto IS NULL OR o.upto IS NULL OR s.amount IS DISTINCT FROM o.amount)
SELECT c.payment_day, c.upto AS closed_day, count(s.payment_id) AS payment_count, 0.0 + coalesce(sum(s.amount), 0.0) AS total_amount
FROM c LEFT JOIN s ON s.payment_day = c.payment_day AND s.upto = c.upto GROUP BY ALL
"""

RECORD_LATENESS_REPORT_SQL = """
WITH arrived AS (SELECT DISTINCT * FROM log_arrivals),
r AS (SELECT DISTINCT log_name, l.log_partition, l.log_offset, arrived_ts, event_ts FROM card_payments p JOIN arrived l
        ON log_name = 'card_payments' AND l.log_partition = p.log_partition AND l.log_offset = p.log_offset
      UNION ALL
      SELECT DISTINCT log_name, l.log_partition, l.log_offset, arrived_ts, event_ts FROM account_updates a JOIN arrived l
        ON log_name = 'account_updates' AND l.log_partition = a.log_partition AND l.log_offset = a.log_offset),
m AS (SELECT log_name, arrived_ts, max(max(event_ts)) OVER (PARTITION BY log_name ORDER BY arrived_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM r GROUP BY log_name, arrived_ts),
b AS (SELECT log_name, CAST(arrived_ts AS DATE) AS arrival_day,
             greatest(0, coalesce((epoch_us(clock) - epoch_us(event_ts)) // 1000, 0)) AS ms
      FROM r JOIN m USING (log_name, arrived_ts))
SELECT log_name, arrival_day, count(*) AS record_count, count(*) FILTER (ms > 0) AS late_count,
       quantile_disc(ms, 0.99) AS p99_lateness_ms, max(ms) AS max_lateness_ms FROM b GROUP BY ALL
"""
