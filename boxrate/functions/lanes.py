"""Lane ids: a directed port pair encoded as nine characters.

The origin port id is written as decimal text left-padded with zeros to four
characters, then a literal ``0``, then the destination the same way: ports 796
and 587 give ``079600587``. Ids longer than four digits are cut to their first
four characters, as ``lpad`` does; port ids are expected to lie in 0..9999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANE_PORT_WIDTH = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_lane(origin: Column | str, destination: Column | str) -> Column:
    """Nine-character lane id of a directed (origin, destination) port pair."""
    return F.concat(
        F.lpad(_col(origin).cast("string"), LANE_PORT_WIDTH, "0"),
        F.lit("0"),
        F.lpad(_col(destination).cast("string"), LANE_PORT_WIDTH, "0"),
    )


def lane_origin(lane_id: Column | str) -> Column:
    """Origin port id: the integer in the lane's first four characters."""
    return F.left(_col(lane_id), F.lit(LANE_PORT_WIDTH)).try_cast("int")


def lane_destination(lane_id: Column | str) -> Column:
    """Destination port id: the integer in the lane's last four characters."""
    return F.right(_col(lane_id), F.lit(LANE_PORT_WIDTH)).try_cast("int")
