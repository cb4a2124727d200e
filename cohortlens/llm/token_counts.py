"""Token counts for full document texts.

Counting is a map-only scan. An Arrow UDF splits the texts at safe boundaries, encodes the chunks in batches balanced
by byte size (see `encoders`), and returns only the counts, so token ids never reach Python or the JVM.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cohortlens.llm.batches import sanitize_utf8
from cohortlens.llm.encoders import TokenizerFile


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add `n_bytes`, the UTF-8 size of the full `text`, and `n_tokens`, as counted by the tokenizer's library.

    BOS and EOS tokens are not counted, and special token strings in a text follow the library's own handling. Null text
    is treated as empty, so both counts are 0. Invalid UTF-8 is encoded as replacement characters. All rows, including
    duplicates, are preserved, and only existing columns with those two names are overwritten. Empty input gives empty
    output.
    """

    @arrow_udf("long")
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or tokenizer.load()
            yield pa.array(encoder.lengths(texts))

    sizes = {
        "n_bytes": expr("bigint(coalesce(octet_length(text), 0))"),
        "n_tokens": count_udf(sanitize_utf8()),
    }
    return documents.withColumns(sizes)
