"""Colliding report labels, worked out by hand."""

from __future__ import annotations

from shopfloor.functions import qualified_label
from shopfloor.operators.quality import label_collisions


def test_only_products_of_one_brand_collide(spark):
    # Made-up products: 1 and 2 differ in blanks and case, 3 has another brand, 4 and 5 share their label.
    rows = [(1, "Road One", "Acme"), (2, "road one ", "Acme"), (3, "Road One", "Other"), (4, "Kid", None), (5, "Kid", None)]
    products = spark.createDataFrame(rows, "product_id int, product_name string, brand_name string")
    got = label_collisions(products, "product", "product_id", qualified_label("product_name", "brand_name"),
                           ["product_name", "brand_name"]).collect()
    assert sorted(tuple(r) for r in got) == [
        ("product", "kid ()", "Kid ()", 2, 1),
        ("product", "road one (acme)", "Road One (Acme)", 1, 2),
        ("product", "road one (acme)", "road one  (Acme)", 1, 2),
    ]
