"""Small test corpora. All texts are synthetic, and the malformed ones are intentional."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwise.sources.tables import create_small_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "12345 !!! ???",
    "It's we'll THEY'RE 'tis i'm 's ''ll don't, won't.",
    "two  spaces   three\t\ttabs \n\n new lines \n",
    "no break   space  em 　wide \u0085next \x1c\x1f separators — dash",
    "ends here<|endoftext|>and goes on  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>",
    "<|endoftext|>",
    "Café CAFÉ Straße İstanbul ΟΔΟΣ J̌ ÀÞÿ, Привет, ЁЖ!",
    "日本語のテキスト。 한국어 🙂👩‍👩‍👧 ١٢٣ ½",
    "nul\x00byte and � and \U0010ffff",
    "a" * 3_001 + " " + "ab" * 700 + " " + "-" * 513 + " " * 70 + "0" * 99,
    "same line\nsame line\nsame line\r\n \n \nother",
    "x..,y,.z. ,a .b",
]

_SYLLABLES = {
    "aa": "ka lo mi nu te ri sa wo ha ki ma no".split(),
    "bb": "sch ein ung ber ver keit ach zu pf ie ü ß".split(),
    "cc": "que eau ment ou é ç oi ai elle tion eux è".split(),
}


def generate_prose(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    parts = []
    for position in range(1, n_words + 1):
        suffix = (
            "." if position == n_words else rng.choice([" "] * 14 + [", ", ". ", ".\n"])
        )
        parts.append("".join(rng.choices(syllables, k=rng.randint(1, 3))) + suffix)
    return "".join(parts)


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random strings from characters that tokenizers tend to handle differently."""
    rng = random.Random(7)
    alphabet = [*"aAbstle'.,1 ", "  ", "\n", "\t", "é", "́", " ", "字", "<|endoftext|>"]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(count)]


def generate_mixed_texts() -> list[str | None]:
    """Generate a mix of edge cases, fuzzed and regular texts, duplicates and one long text."""
    regular_texts = [
        generate_prose(seed, 5 + 9 * seed, sorted(_SYLLABLES)[seed % 3])
        for seed in range(40)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(300),
        *regular_texts,
        *regular_texts[:3],
        generate_prose(99, 9_000),
    ]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    colliding_names = "ids digest count length score row measures n_words n_tokens component_id bucket"
    df = create_small_table(spark, "doc_id bigint, text string", rows)
    return df.withColumns({name: lit("extra") for name in colliding_names.split()})


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by doc_id, asserting that doc_id is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def to_arrow_array(texts) -> pa.Array:
    """Convert texts to the Arrow array a task receives, with nulls replaced by empty strings."""
    return pa.array([text or "" for text in texts], pa.string())
