"""``python -m reelkin JOB DATA_DIR OUT_DIR [options]``; also a script for ``spark-submit``."""

from reelkin.cli import main

if __name__ == "__main__":
    main()
