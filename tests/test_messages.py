"""Message decoding and quality rules against their plain-Python statement."""

from pyspark.sql import functions as F
from vitrine.sources import messages as M
from vitrine.spec import PRODUCT
from .helpers import assert_same


def test_encode_decode_round_trip(spark, root):
    from vitrine import tables

    stored = tables.read(spark, root, "wh_product")
    encoded = M.encode(stored, PRODUCT, "product").withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()
    )
    back = M.decoded_rows(encoded, PRODUCT).select(*PRODUCT.names)
    assert_same(back, stored.collect())
