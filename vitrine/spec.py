"""Entity specs of the retail star schema.

One spec per entity drives parsing, renaming, typing, validation, CSV headers
and message encoding, so the four entities share one code path.  Column order
is the wire order used by CSV snapshots and JSON messages.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SMALLINT_RANGE = (-32768, 32767)


@dataclass(frozen=True)
class Col:
    """One warehouse column.

    ``kind`` says how a JSON value becomes this column: ``whole`` (a whole
    number), ``text`` (a string as given), ``number_text`` (a number written as
    text without a trailing ``.0``), ``decimal`` (rounded to the type's scale) or
    ``date`` (ISO ``yyyy-mm-dd`` text).
    """

    name: str
    dtype: str
    kind: str
    wire: str | None = None
    required: bool = False
    max_length: int | None = None
    max_digits: int | None = None
    value_range: tuple[int, int] | None = None

    @property
    def wire_name(self) -> str:
        return self.wire or self.name


@dataclass(frozen=True)
class Entity:
    name: str
    key: str
    columns: tuple[Col, ...]
    compare_ignore: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def wire_names(self) -> list[str]:
        return [c.wire_name for c in self.columns]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)

    @property
    def wire_ddl(self) -> str:
        return ", ".join(f"{c.wire_name} {c.dtype}" for c in self.columns)


PRODUCT = Entity(
    name="product",
    key="productid",
    columns=(
        Col("productid", "bigint", "whole", wire="productID", required=True, max_digits=15),
        Col("product_name", "string", "text", required=True, max_length=250),
        Col("brandid", "bigint", "whole", wire="brandID", required=True, max_digits=10),
        Col("original_price", "int", "whole"),
        Col("discount", "int", "whole"),
        Col("price", "int", "whole"),
        Col("discount_percent", "string", "number_text", max_length=10),
        Col("rating", "string", "number_text", max_length=10),
        Col("review_count", "int", "whole", value_range=SMALLINT_RANGE),
        Col("quantity_sold", "int", "whole", value_range=SMALLINT_RANGE),
        Col("shopid", "bigint", "whole", wire="shopID"),
        Col("dateid", "int", "whole", wire="dateID"),
    ),
)

SHOP = Entity(
    name="shop",
    key="shopid",
    columns=(
        Col("shopid", "bigint", "whole", wire="Shop_ID", required=True),
        Col("shop_name", "string", "text", wire="shopName", required=True, max_length=40),
        Col("avg_rating_point", "decimal(8,4)", "decimal", required=True),
        Col("days_since_joined", "int", "whole"),
        Col("review_count", "int", "whole"),
        Col("total_follower", "int", "whole"),
    ),
)

BRAND = Entity(
    name="brand",
    key="brandid",
    columns=(
        Col("brandid", "bigint", "whole", wire="brandID", required=True, max_digits=10),
        Col("brand_name", "string", "text", required=True, max_length=20),
    ),
)

DATE = Entity(
    name="date",
    key="dateid",
    columns=(
        Col("dateid", "int", "whole", wire="dateID", required=True),
        Col("date", "date", "date", required=True),
        Col("day", "int", "whole", required=True),
        Col("month", "int", "whole", required=True),
        Col("year", "int", "whole", required=True),
        Col("month_name", "string", "text", max_length=12),
        Col("quarter", "int", "whole"),
        Col("days_ago", "int", "whole"),
    ),
    # The day count depends on the day a row was sent, so it is not part of a row's identity.
    compare_ignore=("days_ago",),
)

ENTITIES = {e.name: e for e in (PRODUCT, SHOP, BRAND, DATE)}

# Default topic of each entity; callers may pass their own mapping.
DEFAULT_TOPICS = {"product": "product", "shop": "shop", "brand": "brand", "date": "date"}
