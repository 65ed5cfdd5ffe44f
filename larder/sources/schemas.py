"""File names and ordered schemas of the fourteen sources that the restaurant chain exports."""

from __future__ import annotations

from dataclasses import dataclass

from larder.functions.values import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    JSON,
    TEXT,
    TIMESTAMP,
    ValueType,
    bounded_int,
    bounded_text,
)


@dataclass(frozen=True)
class Source:
    """Definition of a CSV source. Fields are mapped by position; header names are ignored."""

    name: str
    file_names: tuple[str, ...]
    fields: dict[str, ValueType]

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.fields)

    @property
    def key(self) -> str:
        """The name of the ID column, which is always the first field."""
        return self.columns[0]

    @property
    def ddl(self) -> str:
        """The DDL schema of the source's bronze table. JSON fields are stored as strings."""
        return ", ".join(
            f"{name} {dtype.spark_type}" for name, dtype in self.fields.items()
        )


def _define_source(name: str, *file_names: str, **fields: ValueType) -> Source:
    return Source(name, file_names or (f"{name}.csv",), fields)


# Schemas of the exported files. The file name defaults to <source>.csv.
INGREDIENTS = _define_source(
    "ingredients",
    ingredient_id=TEXT,
    ingredient_name=TEXT,
    category=TEXT,
    unit_of_measure=TEXT,
    cost_per_unit=DOUBLE,
    supplier_id=TEXT,
    shelf_life_days=BIGINT,
    minimum_stock_level=BIGINT,
    maximum_stock_level=BIGINT,
    is_perishable=BOOLEAN,
    storage_requirements=TEXT,
    created_at=TIMESTAMP,
    is_active=BOOLEAN,
    expiry_countdown_days=BIGINT,
)
INVENTORY_LEDGER = _define_source(
    "inventory_ledger",
    "inventory_ledger_part1.csv",
    "inventory_ledger_part2.csv",
    ledger_id=TEXT,
    store_id=TEXT,
    ingredient_id=TEXT,
    batch_id=TEXT,
    transaction_type=TEXT,
    quantity_change=DOUBLE,
    quantity_after=DOUBLE,
    unit_cost=DOUBLE,
    reference_id=TEXT,
    transaction_date=DATE,
    created_at=DATE,
)
INVENTORY_BATCHES = _define_source(
    "inventory_batches",
    batch_id=TEXT,
    store_id=TEXT,
    ingredient_id=TEXT,
    quantity_received=BIGINT,
    quantity_remaining=DOUBLE,
    cost_per_unit=DOUBLE,
    received_date=DATE,
    expiry_date=DATE,
    supplier_batch_number=TEXT,
    status=TEXT,
    created_at=DATE,
)
PRODUCTS = _define_source(
    "products",
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    cost_price=DOUBLE,
    selling_price=DOUBLE,
    prep_time_minutes=BIGINT,
    is_available=BOOLEAN,
    product_details=JSON,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
PURCHASE_ORDER_LINES = _define_source(
    "purchase_order_lines",
    purchase_order_line_id=TEXT,
    purchase_order_id=TEXT,
    ingredient_id=TEXT,
    quantity_ordered=BIGINT,
    unit_cost=DOUBLE,
    line_total=DOUBLE,
    quantity_received=BIGINT,
    received_date=DATE,
    created_at=TIMESTAMP,
)
PURCHASE_ORDERS = _define_source(
    "purchase_orders",
    purchase_order_id=TEXT,
    store_id=TEXT,
    supplier_id=TEXT,
    order_date=TIMESTAMP,
    expected_delivery_date=DATE,
    status=TEXT,
    total_amount=DOUBLE,
    created_by=TEXT,
    created_at=TIMESTAMP,
)
RECIPE_INGREDIENTS = _define_source(
    "recipe_ingredients",
    recipe_ingredient_id=TEXT,
    recipe_id=TEXT,
    ingredient_id=TEXT,
    quantity_required=DOUBLE,
    unit_of_measure=TEXT,
    is_optional=BOOLEAN,
    notes=TEXT,
    created_at=TIMESTAMP,
)
RECIPES = _define_source(
    "recipes",
    recipe_id=TEXT,
    product_id=TEXT,
    recipe_name=TEXT,
    version=BIGINT,
    instructions=TEXT,
    prep_time_minutes=BIGINT,
    serving_size=BIGINT,
    created_at=TIMESTAMP,
    is_active=BOOLEAN,
)
STORES = _define_source(
    "stores",
    store_id=TEXT,
    store_name=TEXT,
    address=TEXT,
    suburb=TEXT,
    city=TEXT,
    state=TEXT,
    postcode=BIGINT,
    phone=TEXT,
    manager_name=TEXT,
    opening_date=DATE,
    store_config=JSON,
    created_at=TIMESTAMP,
    is_active=BOOLEAN,
    fixed_profit_rate=DOUBLE,
)
SUPPLIERS = _define_source(
    "suppliers",
    supplier_id=TEXT,
    supplier_name=TEXT,
    supplier_type=TEXT,
    contact_person=TEXT,
    phone=TEXT,
    email=TEXT,
    address=TEXT,
    payment_terms=TEXT,
    delivery_days=JSON,
    specialties=JSON,
    is_active=BOOLEAN,
    created_at=TIMESTAMP,
)
TRANSACTION_LINES = _define_source(
    "transaction_lines",
    transaction_id=TEXT,
    product_id=TEXT,
    quantity=BIGINT,
    unit_price=DOUBLE,
    line_total=DOUBLE,
    customization=JSON,
    preparation_notes=TEXT,
    created_at=TIMESTAMP,
)
TRANSACTIONS = _define_source(
    "transactions",
    transaction_id=TEXT,
    store_id=TEXT,
    staff_id=TEXT,
    transaction_datetime=TIMESTAMP,
    total_amount=DOUBLE,
    tax_amount=DOUBLE,
    payment_info=JSON,
    order_source=TEXT,
    created_at=TIMESTAMP,
)
DATES = _define_source(
    "dates",
    "dim_date_with_weather.csv",
    date=DATE,
    date_display=bounded_text(20),
    year=bounded_int(4),
    quarter=bounded_int(1),
    month=bounded_int(2),
    month_name=bounded_text(20),
    month_abbr=bounded_text(3),
    day_of_week=bounded_int(1),
    day_of_week_name=bounded_text(20),
    day_of_week_abbr=bounded_text(3),
    season=bounded_text(10),
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
    holiday_name=bounded_text(100),
    is_business_day=BOOLEAN,
    is_today=BOOLEAN,
    is_current_month=BOOLEAN,
    is_current_quarter=BOOLEAN,
    is_current_year=BOOLEAN,
    days_from_today=BIGINT,
    weather=JSON,
)
WASTE_TRACKING = _define_source(
    "waste_tracking",
    waste_id=TEXT,
    store_id=TEXT,
    ingredient_id=TEXT,
    batch_id=TEXT,
    waste_date=DATE,
    quantity_wasted=DOUBLE,
    unit_cost=DOUBLE,
    total_cost=DOUBLE,
    waste_reason=TEXT,
    reported_by=TEXT,
)

SOURCES = {
    source.name: source
    for source in (
        INGREDIENTS,
        INVENTORY_LEDGER,
        INVENTORY_BATCHES,
        PRODUCTS,
        PURCHASE_ORDER_LINES,
        PURCHASE_ORDERS,
        RECIPE_INGREDIENTS,
        RECIPES,
        STORES,
        SUPPLIERS,
        TRANSACTION_LINES,
        TRANSACTIONS,
        DATES,
        WASTE_TRACKING,
    )
}
SOURCE_BY_FILE_NAME = {
    name: source for source in SOURCES.values() for name in source.file_names
}
