"""Rows of landed files that wait until the manifest lists their file.

A file can land before its manifest row does, and only the manifest tells whether the file's
header can be trusted. So the manifest is read anew in every micro-batch, and rows of files
that it does not list yet are stored and looked at again with the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.operators.readings import final_readings
from lotcast.streaming import tables

Manifest = Callable[[], DataFrame]


def listed_readings(landed: DataFrame, batch_id: int, manifest: Manifest, waiting_path: str) -> DataFrame:
    """Cleaned readings of the files listed by now, from this batch or waiting since an earlier one.

    ``manifest`` returns the manifest as it is at the call. The rows that still wait are written
    as version ``batch_id``, made from the version before it, so a batch can run again.
    """
    earlier = tables.previous_version(landed.sparkSession, waiting_path, batch_id)
    if earlier is not None:
        landed = landed.unionByName(earlier)
    files = manifest()
    names = files.select(F.col("object_name").alias("snapshot_file"))
    tables.write_version(landed.join(names, "snapshot_file", "left_anti"), waiting_path, batch_id)
    return final_readings(landed, files)
