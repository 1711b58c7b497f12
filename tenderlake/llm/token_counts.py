"""Count tokens per document."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tenderlake.llm.batches import Batches, map_text_batches, select_texts
from tenderlake.llm.vocabulary import Vocabulary


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, without a shuffle.

    An Arrow function tokenizes batches balanced by byte size and returns only the counts. Texts are
    split at boundaries that no token crosses, so a long text can span several batches and still
    match the tokenizer library's count for the whole text. Special tokens count as one token each.

    Null or empty text has 0 tokens. Duplicate rows and rows with a null `doc_id` are counted
    normally, extra columns are ignored, and empty input produces no rows.
    """
    vocabulary = Vocabulary.load(tokenizer_path)

    def count_batch_tokens(batches: Batches) -> Batches:
        encoder = vocabulary.encoder()
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": encoder.count(batch["text"]),
                }
            )

    return map_text_batches(
        select_texts(documents),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
