"""Exact token counts under a unigram vocabulary (Kudo, 2018), without materializing the tokens.

An Aho-Corasick automaton finds every piece that occurs in a text, and a Viterbi pass tracks only
the best score and its piece count. Counting runs map-side.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from reviewlens.llm.corpus import prepare_for_text_kernels, sanitize_text
from reviewlens.llm.kernels.viterbi import PieceCounter


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores and the text normalization applied before segmentation.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise,
    consecutive unknown characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = str


def load_vocabulary(path: str | Path) -> UnigramVocabulary:
    """Load the non-special pieces, their scores and the normalizer from a SentencePiece model.

    Token counts always use the unigram algorithm, regardless of the file's model type.
    """
    model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = (i for i in ids if not any(check(i) for check in special_checks))
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    return UnigramVocabulary(scores, any(map(model.is_byte, ids)), model.normalize)


def count_tokens(
    df: DataFrame,
    vocabulary: UnigramVocabulary,
    text: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add a column with the token count of each full text's highest-scoring segmentation.

    Scores are summed in double precision. Ties are broken by the longest piece, starting from the
    end, to match the public unigram tokenizers. Null and empty texts have 0 tokens. All rows are
    preserved, including duplicates, as are all columns that do not collide with ``output_col``.
    """
    scores = vocabulary.scores
    fallback = vocabulary.byte_fallback
    normalize = vocabulary.normalize

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(scores, fallback)
        for texts in batches:
            yield pa.array(
                [counter.count(normalize(doc)) for doc in texts.to_pylist()], pa.int64()
            )

    return prepare_for_text_kernels(df).withColumn(
        output_col, count_tokens_udf(sanitize_text(text))
    )
