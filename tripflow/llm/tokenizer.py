"""A serialisable wrapper around a Hugging Face `tokenizers` file, for use on executors."""

import os
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
import tokenizers

from tripflow.llm.ragged import RaggedArray
from tripflow.llm.segments import SegmentCache, encode_each

_PROBE_TEXT = (
    "It's  one, two;\n\nthree.Four \n5 x:y été e.g. <a> 世界!? end\nOf it.\nSo "
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory) / name)


class Tokenizer:
    """A tokenizer that holds its definition in memory, so only the driver needs the file.

    Broadcast it before use so that each worker loads it once and reuses its cache across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.largest_id: int = max(self._load().get_vocab().values())

    def _load(self) -> tokenizers.Tokenizer:
        hf_tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer

    @cached_property
    def _encode(self) -> Callable[[pa.StringArray], RaggedArray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        hf_tokenizer = self._load()

        def encode(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in hf_tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]

        cache = SegmentCache(encode)
        splits_at_words = (
            cache.encode(pa.array([_PROBE_TEXT])).values.tolist()
            == encode([_PROBE_TEXT])[0]
        )
        return cache.encode if splits_at_words else partial(encode_each, encode)

    def encode(self, texts: pa.StringArray, end_id: int) -> RaggedArray:
        """Encode each text without truncation or added special tokens, then append `end_id`."""
        return self._encode(texts).ended_by(end_id)
