"""Reading a real drop folder: listing, manifest parsing and decoding on executors."""

import bz2
import os
import pickle
import tempfile

import pandas as pd
from ticklake.sources.snapshots import read_snapshots


def _write(root, name, data: bytes):
    os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
    with open(os.path.join(root, name), "wb") as f:
        f.write(data)


def test_load_drop_folder(spark):
    from ticklake.plans.warehouse import load_drop_folder

    root = tempfile.mkdtemp(prefix="ticklake-drop-")
    # Made-up snapshots of two feeds on two days.
    for feed, when, last, volume in [("compA", "2021-03-04 09:05:02", "10.5", 3), ("compA", "2021-03-05 09:05:02", "11", 0),
                                     ("peapme", "2021-03-04 10:00:00", "10.0", 2)]:
        frame = pd.DataFrame({"symbol": ["1rPAA"], "name": ["ALPHA"], "last": [last], "volume": [volume]}, index=["1rPAA"])
        _write(root, f"2021/{feed} {when}.000000.bz2", bz2.compress(pickle.dumps(frame)))
    counts = {r.table: r.rows for r in load_drop_folder(spark, root, tempfile.mkdtemp(prefix="ticklake-wh-")).collect()}
    assert counts == {"companies": 1, "stocks": 2, "daystocks": 1, "file_done": 3}
