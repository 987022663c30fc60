"""Customer survey answers, on a scale of 1 to 10, and the net promoter score."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, floor, when

from tallyhouse.functions.ratios import Ratio

LOWEST_SCORE, HIGHEST_SCORE = 1, 10
HIGHEST_DETRACTOR, LOWEST_PROMOTER = 6, 9
MIN_RECOMMEND_SCORE = 7


def _clamp_score(score: Column) -> Column:
    """Clamp a raw score to the valid range and truncate it to an integer, preserving nulls."""
    clamped = when(score < LOWEST_SCORE, LOWEST_SCORE).when(
        score > HIGHEST_SCORE, HIGHEST_SCORE
    )
    return clamped.otherwise(score).cast("int")


def survey_answer_columns(
    service_score: Column, product_score: Column
) -> dict[str, Column]:
    """Derive the four stored answer columns from a response's two raw scores."""
    service_score = _clamp_score(service_score)
    product_score = _clamp_score(product_score)
    overall_score = floor((service_score + product_score) / 2).cast("int")
    return {
        "service_score": service_score,
        "product_score": product_score,
        "overall_score": overall_score,
        "would_recommend": overall_score >= MIN_RECOMMEND_SCORE,
    }


def promoter_counts() -> dict[str, Column]:
    """Return the aggregates required by ``net_promoter_score``."""
    return {
        "surveys": count("*"),
        "promoters": count_if(col("overall_score") >= LOWEST_PROMOTER),
        "detractors": count_if(col("overall_score") <= HIGHEST_DETRACTOR),
    }


def net_promoter_score(scale: int = 100) -> Ratio:
    return Ratio(col("promoters") - col("detractors"), "surveys", scale)
