"""How pull requests are reviewed, and whether their authors come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelake import schemas
from issuelake.functions import parse_instant, repo_from_resource_url, seconds_between
from issuelake.operators.quantiles import with_quantiles
from issuelake.session import written


def _reviews_by_others(raw_prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews that have a time and don't come from an author of the pull request."""
    authors = raw_prs.select(F.col("id").alias("pull_request_id"), F.col("user.id").alias("reviewer")).distinct()
    timed = reviews.withColumns({"reviewer": F.col("user.id"), "submitted_at": parse_instant("submitted_at")})
    return timed.where(F.col("submitted_at").isNotNull()).join(authors, ["pull_request_id", "reviewer"], "left_anti")


def pr_review_latency(current_prs: DataFrame, raw_prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per repository: pull requests, those reviewed, and hours from creation to the first review.

    A review counts if it has a time and doesn't come from an author of the
    pull request; one from a deleted account counts. Hours may be negative
    where the reviewer's clock was behind.
    """
    counted = _reviews_by_others(raw_prs, reviews)
    first = counted.groupBy("pull_request_id").agg(F.min("submitted_at").alias("first_review"))
    prs = current_prs.select(F.col("id").alias("pull_request_id"), "repo_name", "created_at").join(first, "pull_request_id", "left")
    timed = prs.select("repo_name", "first_review", (seconds_between("created_at", "first_review") / 3600).alias("hours"))
    timed = written(timed, "review-times")
    grouped = timed.groupBy("repo_name").agg(
        F.count("*").alias("prs"), F.count("first_review").alias("reviewed_prs"), F.avg("hours").alias("mean_hours")
    )
    return with_quantiles(grouped, timed, ["repo_name"], F.col("hours"), [0.5], ["median_hours"])


def merges_without_approval(current_prs: DataFrame, raw_prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Merged pull requests that no one but their author had approved by the time of the merge.

    A reviewer's verdict is their latest approval, request for changes or
    dismissal; comments leave it as it is. Each review from a deleted account
    stands for a reviewer of its own.
    """
    merged = current_prs.where(F.col("merged_at").isNotNull()).select("id", "repo_name", "number", "merged_at")
    by_others = _reviews_by_others(raw_prs, reviews.withColumnRenamed("id", "review_id"))
    in_time = by_others.join(merged.select(F.col("id").alias("pull_request_id"), "merged_at"), "pull_request_id").where(
        F.col("submitted_at") <= F.col("merged_at")
    )
    state = F.upper("state")
    rules = F.when(state.isin("APPROVED", "CHANGES_REQUESTED", "DISMISSED"), F.struct("submitted_at", "review_id", state.alias("state")))
    unknown = F.when(F.col("reviewer").isNull(), F.col("review_id"))
    verdicts = in_time.groupBy("pull_request_id", "reviewer", unknown.alias("unknown")).agg(F.max(rules)["state"].alias("verdict"))
    counts = verdicts.groupBy(F.col("pull_request_id").alias("id")).agg(
        F.count("*").alias("reviewers"),
        F.count_if(F.col("verdict") == "CHANGES_REQUESTED").alias("changes_requested"),
        F.count_if(F.col("verdict") == "APPROVED").alias("approvals"),
    )
    found = merged.join(counts, "id", "left").fillna(0, ["reviewers", "changes_requested", "approvals"])
    return found.where(F.col("approvals") == 0).drop("approvals")


def pr_cycle_time_stages(current_prs: DataFrame, raw_prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean hours to the first review, from there to the approval and on to the merge, per repository and month of merge.

    Only reviews by others up to the merge count, and the means cover pull
    requests that were approved by then.
    """
    merged = current_prs.where(F.col("merged_at").isNotNull()).select("id", "repo_name", "created_at", "merged_at")
    in_time = merged.select(F.col("id").alias("pull_request_id"), "merged_at").join(_reviews_by_others(raw_prs, reviews.drop("id")), "pull_request_id").where(
        F.col("submitted_at") <= F.col("merged_at")
    )
    approved = F.when(F.upper("state") == "APPROVED", F.col("submitted_at"))
    steps = in_time.groupBy(F.col("pull_request_id").alias("id")).agg(F.min("submitted_at").alias("reviewed_at"), F.min(approved).alias("approved_at"))
    rows = merged.join(steps, "id", "left")

    def mean_hours(start: str, end: str) -> Column:
        return F.avg(F.when(F.col("approved_at").isNotNull(), seconds_between(start, end))) / 3600

    return rows.groupBy("repo_name", F.date_format("merged_at", "yyyy-MM").alias("merge_month")).agg(
        F.count("*").alias("merged_prs"),
        F.count("approved_at").alias("approved_prs"),
        mean_hours("created_at", "reviewed_at").alias("mean_hours_to_first_review"),
        mean_hours("reviewed_at", "approved_at").alias("mean_hours_to_approval"),
        mean_hours("approved_at", "merged_at").alias("mean_hours_to_merge"),
        mean_hours("created_at", "merged_at").alias("mean_hours_total"),
    )


def contributor_absence_factor(current_authors: DataFrame) -> DataFrame:
    """Per repository, the smallest number of contributors who together made half of its merged pull requests; bots don't count."""
    is_bot = F.coalesce(F.col("user.type") == "Bot", F.lit(False))
    merged = current_authors.where(F.col("merged_at").isNotNull() & F.col("user.id").isNotNull() & ~is_bot)
    shares = merged.groupBy("repo_name", F.col("user.id").alias("author")).agg(F.count("*").alias("prs"))
    largest_first = Window.partitionBy("repo_name").orderBy(F.col("prs").desc(), "author")
    before = F.coalesce(F.sum("prs").over(largest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("prs").over(Window.partitionBy("repo_name"))
    needed = shares.withColumns({"total": total, "needed": before * 2 < total})
    return needed.groupBy("repo_name").agg(
        F.sum("prs").alias("merged_prs"), F.count("*").alias("contributors"), F.count_if("needed").alias("absence_factor")
    )


def suggest_reviewers(current_prs: DataFrame, raw_prs: DataFrame, reviews: DataFrame, most: int = 3) -> DataFrame:
    """For every open pull request, the people who reviewed the most pull requests of its repository that share a label with it.

    People are ranked once per repository and set of labels, not per pull
    request. Each pull request then takes the first ones that are neither its
    authors nor among its reviewers.
    """
    label_ids = F.from_json("labels", schemas.LABELS)["id"]
    prs = current_prs.select(
        "id", "repo_name", "number", (F.lower("state") == "open").alias("is_open"),
        F.array_sort(F.array_distinct(F.array_compact(F.coalesce(label_ids, F.array().cast("array<bigint>"))))).alias("labels"),
    )
    prs = written(prs, "labelled-prs")
    known = _reviews_by_others(raw_prs, reviews).where(F.col("reviewer").isNotNull()).select(F.col("pull_request_id").alias("id"), "reviewer").distinct()
    reviewed = written(known.join(prs, "id"), "reviewed-prs")
    people = reviewed.groupBy("repo_name", "reviewer").agg(F.count("*").alias("reviewed_prs"))
    by_labels = reviewed.groupBy("repo_name", F.col("labels").alias("theirs"), "reviewer").agg(F.count("*").alias("prs"))
    authors = raw_prs.select("id", F.col("user.id").alias("reviewer")).where(F.col("reviewer").isNotNull())
    involved = written(authors.union(known).distinct(), "involved")
    n_involved = involved.groupBy("id").agg(F.count("*").alias("involved"))
    open_prs = written(prs.where("is_open").join(n_involved, "id", "left").fillna(0, ["involved"]), "open-prs")
    # No pull request passes over more people than are involved in it, so its labels need no more places than these.
    wanted = open_prs.groupBy("repo_name", "labels").agg((F.max("involved") + most).alias("places"))
    sharing = (
        wanted.withColumn("label", F.explode("labels"))
        .join(by_labels.select("repo_name", "theirs").distinct().withColumn("label", F.explode("theirs")), ["repo_name", "label"])
        .select("repo_name", "labels", "theirs")
        .distinct()
    )
    similar = sharing.join(by_labels, ["repo_name", "theirs"]).groupBy("repo_name", "labels", "reviewer").agg(F.sum("prs").alias("similar_prs"))
    similar = written(similar.join(people, ["repo_name", "reviewer"]), "similar-reviewers")
    found = wanted.join(similar.groupBy("repo_name", "labels").agg(F.count("*").alias("found")), ["repo_name", "labels"], "left").fillna(0, ["found"])
    busiest = people.withColumn("at", F.row_number().over(Window.partitionBy("repo_name").orderBy(F.col("reviewed_prs").desc(), "reviewer")))
    # The busiest people fill the places left; as many of them as were found already may be among those.
    others = (
        found.where(F.col("found") < F.col("places"))
        .select("repo_name", "labels", F.explode(F.sequence(F.lit(1), (F.col("found") + F.col("places")).cast("int"))).alias("at"))
        .join(busiest, ["repo_name", "at"])
        .join(similar, ["repo_name", "labels", "reviewer"], "left_anti")
        .withColumn("similar_prs", F.lit(0).cast("long"))
    )
    best_first = [F.col("similar_prs").desc(), F.col("reviewed_prs").desc(), F.col("reviewer")]
    ranked = (
        similar.unionByName(others.select(*similar.columns))
        .withColumn("place", F.row_number().over(Window.partitionBy("repo_name", "labels").orderBy(*best_first)))
        .join(wanted, ["repo_name", "labels"])
        .where(F.col("place") <= F.col("places"))
        .drop("places")
    )
    free = open_prs.join(ranked, ["repo_name", "labels"]).where(F.col("place") <= F.col("involved") + most).join(involved, ["id", "reviewer"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("place"))
    return free.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "id", "rank", "repo_name", "number", F.col("reviewer").alias("reviewer_id"), "similar_prs", "reviewed_prs"
    )


def contributor_retention(raw_prs: DataFrame) -> DataFrame:
    """Per repository and month of first pull requests: the share of authors active in each later month.

    Months run up to the latest with a pull request of a known author and repository; those without activity are listed
    with a share of 0.
    """
    created = parse_instant("created_at")
    rows = raw_prs.select(
        repo_from_resource_url("url").alias("repo_name"),
        F.col("user.id").alias("author"),
        (F.year(created) * 12 + F.month(created) - 1).alias("month"),
    )
    active = rows.dropna().distinct()
    latest = active.agg(F.max("month")).first()[0] or 0
    first = active.groupBy("repo_name", "author").agg(F.min("month").alias("cohort"))
    later = (F.col("month") - F.col("cohort")).alias("months_later")
    counts = active.join(first, ["repo_name", "author"]).groupBy("repo_name", "cohort", later).agg(F.count("*").alias("active_authors"))
    cohorts = first.groupBy("repo_name", "cohort").agg(F.count("*").alias("authors"))
    every = cohorts.withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(latest) - F.col("cohort"))))
    found = F.coalesce("active_authors", F.lit(0))
    return every.join(counts, ["repo_name", "cohort", "months_later"], "left").select(
        "repo_name", _month_name("cohort").alias("cohort_month"), "months_later", "authors", found.alias("active_authors"),
        (found / F.col("authors")).alias("retention"),
    )


def _month_name(month: str) -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"))
