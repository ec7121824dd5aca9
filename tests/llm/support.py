"""Small test corpora and Python reference implementations for the corpus operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import tiktoken
import tokenizers
from pyspark.sql.functions import lit

from tests.support import table
from tripflow.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tripflow.llm.queries import BYTE_RANKS, WORD_VOCABULARY
from tripflow.llm.tokenizer import resolve_vocabulary_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row row_key text_hash node root count kept keep_id n_shingles component_id ids start shard
    position range found masked score held_out word language names entities kind key_hash
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading and trailing  ",
    "Ünïcödé İstanbul ΣΑΣ é ́x 世界 \U0001f695 K",
    "no break em\x1cseparator\x85next\x00nul line",
    "It's, they're: we'll. 'Quoted' a.b;c\n\nNew\n line \n3.14 <|endoftext|> x<|endoftext|>.",
    "x" * 5_000,
]

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(seed, num_words, syllables="ka to mi ra su ne lo vi da pe zu fo"):
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = {name: lit(f"their {name}") for name in CONFLICTING_COLUMN_NAMES}
    return table(spark, schema, list(rows)).repartition(3).withColumns(extra_columns)


def encode_with_reference_tokenizer(texts, vocabulary_name=WORD_VOCABULARY):
    tokenizer = tokenizers.Tokenizer.from_file(resolve_vocabulary_path(vocabulary_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def build_byte_encoding(pattern=SPLIT_PATTERN):
    ranks = {
        token: rank
        for rank, token in enumerate(read_ranks(resolve_vocabulary_path(BYTE_RANKS)))
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
