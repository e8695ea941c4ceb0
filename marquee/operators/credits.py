"""Views of the cast and crew tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.columns import union_all


def filter_director_credits(crew: DataFrame) -> DataFrame:
    """Return director credits, excluding assistants and other jobs in the Directing department."""
    return crew.filter(
        (F.col("department") == "Directing") & (F.col("job") == "Director")
    )


def get_credit_links(*credits: DataFrame) -> DataFrame:
    """Return the distinct (`movie_id`, `person_id`) pairs in the credits, dropping null person ids."""
    pairs = union_all(df.select("movie_id", "person_id") for df in credits)
    return pairs.filter(F.col("person_id").isNotNull()).distinct()
