"""SentencePiece encoding that keeps the original bytes of every piece."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.piece_bpe import PieceBpe
from cairn.llm.tables import limit_batches


def encode_documents(
    docs: DataFrame, model: PieceBpe, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``offsets`` of every row of ``docs``.

    Token ``k`` stands for the bytes ``offsets[k]`` to ``offsets[k + 1]`` of
    the text in UTF-8.  Where a character takes several byte pieces, the last
    one has its bytes and the others have none.

    Null and empty texts have no tokens and one offset, zero.  Repeated rows
    and ids are encoded row by row.  Other columns are left out.
    """
    limit_batches(docs.sparkSession)

    @F.pandas_udf("token_ids array<int>, offsets array<int>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.encode(t) for t in texts], columns=["token_ids", "offsets"])

    return docs.select(F.col(id_column).alias("doc_id"), encode(F.col(text)).alias("found")).select(
        "doc_id", "found.*"
    )
