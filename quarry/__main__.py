"""``python -m quarry JOB DATA_DIR OUTPUT``, or this file given to ``spark-submit``: see :mod:`quarry.cli`."""

import os
import sys


def _run() -> int:
    if __package__ in (None, ""):
        # Run as a script (spark-submit quarry/__main__.py): make the package
        # importable from the folder that holds it.
        sys.path.insert(1, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from quarry.cli import main
    return main()


if __name__ == "__main__":
    sys.exit(_run())
