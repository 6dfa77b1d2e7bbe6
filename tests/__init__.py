import os

# Idle BLAS threads busy-wait and would compete with Spark tasks for CPU cores.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
