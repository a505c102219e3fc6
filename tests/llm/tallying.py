"""Helper for running ``Tally`` duplicate detection on synthetic keys."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from squallmark.llm.tally import Tally, decode_duplicate_flags


def find_duplicate_keys(
    spark: SparkSession, tally: Tally, blocks: list[tuple]
) -> list[np.ndarray]:
    """Flag the keys in each block that are duplicated within or across blocks.

    Each block is a tuple of its sorted keys and their within-block duplicate flags.
    """
    requests = pa.concat_tables(
        tally.questions(block_id, *block) for block_id, block in enumerate(blocks)
    )
    responses = tally.answers(
        spark.createDataFrame(requests.combine_chunks())
    ).toArrow()
    return [
        decode_duplicate_flags(responses.filter(pc.field("receiver") == block_id))
        for block_id in range(len(blocks))
    ]
