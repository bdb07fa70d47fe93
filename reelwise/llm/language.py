"""Language identification: train on a bounded labelled sample, then classify each full text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    floor,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from reelwise.llm.corpus import apply_text_udf, cache_per_worker, text_column, texts
from reelwise.llm.language_model import (
    PREDICTION_SCHEMA,
    LanguageModel,
    TrainingConfig,
    fit,
)
from reelwise.operators.ranking import top_k

_NUM_EXCERPTS = 4


def train(
    labelled_docs: DataFrame,
    docs_per_language: int = 1_000,
    max_docs: int = 50_000,
    chars_per_doc: int = 1_000,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Fit a model on (doc_id, text, lang) rows, skipping those with no label or no letters.

    The sample has at most ``docs_per_language`` documents per language and ``max_docs`` in total.
    Sampling is hash-based, so it does not depend on partitioning. Documents longer than
    ``chars_per_doc`` are reduced to evenly spaced excerpts totalling about that many characters.
    """
    rows = labelled_docs.filter(col("lang").isNotNull()).select(
        xxhash64(lit(training.seed), "doc_id", "text").alias("draw"),
        col("lang").cast("string"),
        text_column().alias("text"),
    )
    language_counts = (
        rows.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_docs)
    )
    # Downsample each language to about twice its quota before shuffling its rows to one task.
    is_sampled = pmod("draw", "count") < 2 * docs_per_language
    candidates = (
        rows.join(broadcast(language_counts), "lang")
        .filter(is_sampled & col("text").rlike(r"\p{L}"))
        .select("lang", "draw", _extract_excerpts(chars_per_doc).alias("text"))
        .distinct()
    )
    ranked = top_k(candidates, ["lang"], ["draw"], docs_per_language)
    sample = ranked.orderBy("rank", "draw", "lang").limit(max_docs).toArrow()
    return fit(
        sample["text"].combine_chunks(), sample["lang"].combine_chunks(), training
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row independently, from its full text.

    Returns (doc_id, lang_pred, score, familiarity, rejected). ``score`` is the calibrated
    probability of ``lang_pred``, with ties broken by language name. ``familiarity`` is the fraction
    of the text's subwords seen in training. A text is ``rejected`` if either is below the model's
    threshold, meaning it is ambiguous or in a language the model was not trained on.

    Texts that are null or have no letters are labelled "und" with score 0 and rejected. A model
    with no training data labels all other texts "und" too, but does not reject them. Duplicate
    rows and rows with a null id are classified like any other.
    """
    prediction = _predict_language(docs.sparkSession, model).alias("predicted")
    return texts(docs).select("doc_id", prediction).select("doc_id", "predicted.*")


def filter_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep the rows that ``identify_language`` does not reject, unchanged and without a shuffle."""
    return docs.filter(~_predict_language(docs.sparkSession, model)["rejected"])


def _extract_excerpts(max_chars: int) -> Column:
    text = col("text")
    width = max(max_chars // _NUM_EXCERPTS - 1, 1)
    stride = floor((length(text) - width) / (_NUM_EXCERPTS - 1)).cast("int")
    excerpts = [substring(text, stride * i + 1, width) for i in range(_NUM_EXCERPTS)]
    return when(length(text) <= max_chars, text).otherwise(concat_ws(" ", *excerpts))


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    get_model = cache_per_worker(spark, lambda: model)
    return apply_text_udf(lambda batch: get_model().predict(batch), PREDICTION_SCHEMA)
