"""Duplicate profile detection based on shared email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, trim

from marklake.operators.components import connected_components
from marklake.operators.keyed import join_unique
from marklake.operators.large_groups import with_group_aggregates


def build_shared_email_edges(student_emails: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that connect all students with the same ``email``.

    Each student links to the lowest ID in the group, so n rows yield fewer than n edges, not n^2.
    """
    student_emails = student_emails.select(
        col("student_id").alias("a"), "email"
    ).dropna()
    edges = with_group_aggregates(student_emails, ["email"], {"b": F.min("a")})
    return edges.filter(col("a") != col("b")).select("a", "b").distinct()


def duplicate_profile_clusters(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Cluster student IDs linked directly or transitively by a trimmed, lowercased email.

    Considers all stored rows and all requests. IDs with no shared email are excluded.
    """
    columns = ("student_id", lower(trim("email")).alias("email"))
    emails = (
        students.select(*columns)
        .union(requests.select(*columns))
        .filter(col("email") != "")
    )
    members = connected_components(build_shared_email_edges(emails)).toDF(
        "student_id", "cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return join_unique(members, cluster_sizes, ["cluster_id"])
