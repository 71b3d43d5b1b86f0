"""Small tables for the text operators. All texts, numbers and addresses in these tests are
made up."""

DOCUMENTS = "doc_id long, text string, score string, held_out string, label string"


def documents(spark, texts, first=0):
    """Documents with clashing extra columns, which no operator may trip over."""
    return spark.createDataFrame([(first + i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCUMENTS)
