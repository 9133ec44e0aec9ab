"""Landing folder for archived broker records, replayed through a file stream in broker order.

A file stream reads new files by their modification time.  An archive is therefore
cut into slices by broker position, one file each, and the files appear in the
folder in that order and with rising times.  Read one file per micro-batch, the
stream gets an order's records as the broker got them, in batches of bounded size.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame

from courierflow.operators.events import ARRIVAL

#: Records in one slice.
SLICE_RECORDS = 1_000_000


def land_in_broker_order(records: DataFrame, landing_dir: str, slices: int | None = None) -> None:
    """Add ``records`` to the landing folder as files that follow each other in broker order.

    Without a number of ``slices``, each holds about ``SLICE_RECORDS`` records.
    """
    spark = records.sparkSession
    slices = slices or max(1, -(-records.count() // SLICE_RECORDS))
    staged = f"{landing_dir.rstrip('/')}/_staged-{uuid.uuid4().hex[:12]}"  # streams pass over names like this
    records.repartitionByRange(slices, *ARRIVAL).sortWithinPartitions(*ARRIVAL).write.parquet(staged)

    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(name for name in (file.getPath().getName() for file in files.listStatus(path(staged)))
                   if name.startswith("part-"))
    first = time.time_ns() // 1_000_000 - len(names)
    for number, name in enumerate(names):
        # Stores that keep no such times give a file the time at which it is moved.
        files.setTimes(path(staged, name), first + number, -1)
        if not files.rename(path(staged, name), path(landing_dir, name)):
            raise OSError(f"cannot move {name} to {landing_dir}")
    files.delete(path(staged), True)
