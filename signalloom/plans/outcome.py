"""Result type for jobs that can partially succeed and report rejected inputs."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger("signalloom")


class Outcome(NamedTuple):
    """A job's output ``rows`` and its rejected runs or requests (``set_aside``), each with an ID and a ``reason``."""

    rows: DataFrame
    set_aside: DataFrame

    def reported(self) -> DataFrame:
        """Log one warning per rejection reason and return the output rows."""
        id_col = self.set_aside.columns[0]
        reason_counts = self.set_aside.groupBy("reason").agg(
            F.count("*"), F.min(id_col)
        )
        for reason, count, example_id in reason_counts.collect():
            logger.warning(
                "set aside %d as %s, such as %s %s", count, reason, id_col, example_id
            )
        return self.rows
