"""Jobs that look at mail and filters as they were at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.operators import evaluation as E
from textsift.operators import labels as L
from textsift.plans.common import tables
from textsift.sources.storage import stored


def filter_quality_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Each earlier filter's quality per version, to see which release made it better or worse.

    A verdict belongs to the release that ran when the message was checked; checks before
    the first release form a version of their own (NULL). The last check of a message
    under a version counts. Columns: filter_name, version, n, tp, fp, fn, tn, accuracy,
    precision, recall.
    """
    t = tables(spark, root)
    # Releases are a few dozen rows, so each filter's become one array next to its verdicts.
    release = F.struct("released_at", "release_id", "version")
    releases = t.filter_releases.groupBy("filter_name").agg(F.collect_list(release).alias("releases"))
    checks = t.filter_verdicts.join(F.broadcast(releases), "filter_name", "left")
    running = F.array_max(F.filter("releases", lambda r: r["released_at"] <= F.col("checked_at")))
    last = F.max_by("verdict", F.struct("checked_at", "verdict_id")).alias("prediction")
    verdicts = checks.withColumn("version", running.getField("version")).groupBy("filter_name", "version", "msg_id").agg(last)
    labels = L.decided_labels(t.mail_labels, t.categories).select("msg_id", "label")
    quality = E.confusion(verdicts.join(labels, "msg_id"), ["filter_name", "version"])
    return quality.select("filter_name", "version", *E.METRIC_COLUMNS)


def sender_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known about each message's sender domain when it arrived: training features free of later knowledge.

    Columns: msg_id, sender_domain, n_earlier (messages of the domain received before),
    n_known_spam and n_known_ham (those of them whose label records so far decide so).

    Arrivals and changes of known labels are events of a domain in the order of time. Events
    are summed per domain and day first, and then within a day, so that no task holds
    all mail of a domain that sends a large share of it.
    """
    t = tables(spark, root)
    files = t.mail_files.where(F.col("envelope_from").isNotNull() & F.col("received_at").isNotNull())
    domain = F.lower(F.regexp_replace(F.substring_index("envelope_from", "@", -1), r"^\s+|\s+$", ""))
    mail = files.select("msg_id", domain.alias("sender_domain"), F.col("received_at").alias("at")).dropDuplicates(["msg_id"])
    mail = stored(mail, "sender-mail")

    records = L.classify_records(t.mail_labels, t.categories).where(F.col("label").isNotNull())
    decided = records.groupBy("msg_id", "labeled_at").agg(F.min("label").alias("low"), F.max("label").alias("label"))
    decided = decided.withColumn("label", F.when(F.col("low") == F.col("label"), F.col("label")))
    before = F.lag("label").over(Window.partitionBy("msg_id").orderBy("labeled_at"))
    changes = decided.withColumn("before", before).join(mail.withColumnRenamed("at", "received"), "msg_id")

    def change(label: int):
        return F.coalesce((F.col("label") == label).cast("int"), F.lit(0)) - F.coalesce((F.col("before") == label).cast("int"), F.lit(0))

    # A label counts once both it and the message are there.
    known = changes.select("sender_domain", F.greatest("labeled_at", "received").alias("at"), F.lit(0).alias("mail"), change(1).alias("spam"), change(0).alias("ham"))
    arrivals = mail.select("sender_domain", "at", F.lit(1).alias("mail"), F.lit(0).alias("spam"), F.lit(0).alias("ham"))
    counts = "mail", "spam", "ham"
    moments = arrivals.union(known).groupBy("sender_domain", "at").agg(*[F.sum(c).alias(c) for c in counts])
    moments = moments.withColumn("day", F.to_date("at"))
    days = moments.groupBy("sender_domain", "day").agg(*[F.sum(c).alias(c) for c in counts])
    earlier_days = Window.partitionBy("sender_domain").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("sender_domain", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in counts])
    earlier = Window.partitionBy("sender_domain", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    within = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in counts]
    moments = moments.select("sender_domain", "day", "at", *within).join(days, ["sender_domain", "day"])
    totals = [(F.col(c) + F.col(f"{c}_before")).alias(n) for c, n in zip(counts, ("n_earlier", "n_known_spam", "n_known_ham"), strict=True)]
    return mail.join(moments.select("sender_domain", "at", *totals), ["sender_domain", "at"]).select(
        "msg_id", "sender_domain", "n_earlier", "n_known_spam", "n_known_ham"
    )
