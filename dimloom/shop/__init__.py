"""Domain model for the online shop: products, categories, orders and sales, built on the dimension tables."""

SKU = "dim_sku"
BRAND = "dim_brand"
CATEGORY = "dim_category"
USER = "dim_user"

# The column family that holds the dimensions' attributes.
INFO_FAMILY = "info"

# Business tables whose primary key is not called `id`.
KEY_FIELDS = {"coupon": "code", "dict": "code"}
