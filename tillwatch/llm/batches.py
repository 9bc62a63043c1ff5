"""Helpers for rebatching Arrow record batches within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tillwatch.llm.ragged import run_start_mask


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric keys so that no group spans batches. The caller must bound group sizes.

    Unlike a grouped map, this lets a single call process many small groups.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(
            run_start_mask(*(batch[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        elif buffered and any(buffered[-1][key][0] != batch[key][0] for key in keys):
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
