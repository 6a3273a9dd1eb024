"""One thread for each numpy process: Spark already runs one on every core."""

import os

os.environ.setdefault("OMP_NUM_THREADS", "1")
