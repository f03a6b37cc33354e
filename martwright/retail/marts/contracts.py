"""Schema contracts for the published marts."""

from martwright.quality.contracts import Contract, Field

DIM_CUSTOMERS = Contract(
    description="One row per customer account, with its country, what it has ordered and how engaged it is.",
    fields=(
        Field("customer_id", "bigint", "Account number."),
        Field("first_name", "string", "Given name."),
        Field("last_name", "string", "Family name."),
        Field("full_name", "string", "Both names; null if either is missing."),
        Field("email", "string", "Address in lower case. Personal data."),
        Field("country_code", "string", "Two-letter country code."),
        Field("country_name", "string", "Null for an unknown country."),
        Field("country_region", "string", "Sales region of the country."),
        Field("country_currency", "string", "Currency of the country."),
        Field("is_active", "boolean", "Whether the account is open."),
        Field("customer_since", "timestamp_ntz", "Sign-up time in UTC."),
        Field("total_orders", "bigint", "Distinct orders of any status."),
        Field("completed_orders", "bigint", "Distinct completed orders."),
        Field(
            "cancelled_orders",
            "bigint",
            "Distinct cancelled, returned or declined orders.",
        ),
        Field(
            "lifetime_value",
            "double",
            "Total of completed orders, summed in exact cents.",
        ),
        Field(
            "average_order_value",
            "double",
            "Mean total of completed orders; null without any.",
        ),
        Field("first_order_at", "timestamp_ntz", "Earliest order of any status."),
        Field("last_order_at", "timestamp_ntz", "Latest order of any status."),
        Field(
            "customer_lifespan_days",
            "bigint",
            "Days from the first order's date to the last one's.",
        ),
        Field(
            "customer_segment",
            "string",
            "VIP, Regular, Occasional, New or Prospect, by lifetime value.",
        ),
        Field(
            "engagement_status",
            "string",
            "Active, At Risk, Dormant, Churned or Never Ordered, by the last order.",
        ),
        Field(
            "is_high_value",
            "boolean",
            "Whether the lifetime value reaches the high-value mark.",
        ),
        Field(
            "is_first_order_same_day",
            "boolean",
            "Whether the first order came on the day of sign-up.",
        ),
    ),
)

DIM_PRODUCTS = Contract(
    description="One row per catalogue entry, with its sales and its performance and price tiers.",
    fields=(
        Field("product_id", "bigint", "Catalogue number."),
        Field("product_name", "string", "Name in the catalogue."),
        Field("product_category", "string", "Category in the catalogue."),
        Field("price_cents", "bigint", "List price in cents."),
        Field("price_amount", "double", "List price in currency units."),
        Field("currency_code", "string", "Currency of the list price."),
        Field("is_available", "boolean", "Whether the product is on sale."),
        Field("total_orders", "bigint", "Distinct orders of any status."),
        Field("total_quantity_sold", "bigint", "Units in orders of any status."),
        Field(
            "total_revenue",
            "double",
            "Total of completed orders, summed in exact cents.",
        ),
        Field(
            "avg_order_value",
            "double",
            "Mean total of completed orders; null without any.",
        ),
        Field("unique_customers", "bigint", "Distinct customers who ordered it."),
        Field("first_sold_at", "timestamp_ntz", "Earliest order of any status."),
        Field("last_sold_at", "timestamp_ntz", "Latest order of any status."),
        Field(
            "product_performance_tier",
            "string",
            "Best Seller, Popular, Regular or New/No Sales, by revenue.",
        ),
        Field("price_tier", "string", "Premium, Mid-Range or Budget, by list price."),
        Field("is_popular", "boolean", "Whether it has been ordered often."),
    ),
)

FCT_ORDERS = Contract(
    description="One row per order, with its labels, fulfilment times, place in the customer's sequence and revenue.",
    fields=(
        Field("order_id", "bigint", "Order number."),
        Field("customer_id", "bigint", "Key of dim_customers."),
        Field("product_id", "bigint", "Key of dim_products."),
        Field("customer_name", "string", "The customer's full name."),
        Field("customer_email", "string", "The customer's address. Personal data."),
        Field("customer_country_code", "string", "The customer's country code."),
        Field("customer_country_name", "string", "The customer's country."),
        Field("customer_region", "string", "The customer's sales region."),
        Field("product_name", "string", "Name in the catalogue."),
        Field("product_category", "string", "Category in the catalogue."),
        Field(
            "product_unit_price",
            "double",
            "Today's list price, not the one at the time of the order.",
        ),
        Field("quantity", "bigint", "Units ordered."),
        Field("order_total_cents", "bigint", "Total in cents."),
        Field("order_total", "double", "Total in currency units."),
        Field("status_code", "string", "Status code in upper case."),
        Field("status_name", "string", "Null for an unknown status."),
        Field("status_category", "string", "In Progress, Completed or Cancelled."),
        Field("is_status_final", "boolean", "Whether the status can no longer change."),
        Field("payment_method_code", "string", "Payment method code in upper case."),
        Field("payment_method_name", "string", "Null for an unknown method."),
        Field("payment_method_category", "string", "Kind of payment method."),
        Field("ordered_at", "timestamp_ntz", "When the order was placed, in UTC."),
        Field("order_date", "date", "Date on which it was placed."),
        Field("shipped_at", "timestamp_ntz", "Null until it ships."),
        Field("delivered_at", "timestamp_ntz", "Null until it is delivered."),
        Field(
            "hours_to_ship", "bigint", "Clock hours begun between order and shipment."
        ),
        Field(
            "hours_to_deliver",
            "bigint",
            "Clock hours begun between shipment and delivery.",
        ),
        Field(
            "total_fulfillment_hours",
            "bigint",
            "Clock hours begun between order and delivery.",
        ),
        Field("is_shipped", "boolean", "Whether it has a shipping time."),
        Field("is_delivered", "boolean", "Whether it has a delivery time."),
        Field("is_first_order", "boolean", "Whether it is the customer's first."),
        Field("is_completed", "boolean", "False for an unknown status."),
        Field("is_cancelled", "boolean", "False for an unknown status."),
        Field(
            "customer_order_number",
            "bigint",
            "Place among the customer's orders of any status, from 1.",
        ),
        Field("net_revenue", "double", "The total if the order is completed, else 0."),
    ),
)

CUSTOMER_DIRECTORY = Contract(
    description="The customer dimension as other teams' applications read it.",
    fields=(
        Field("customer_id", "bigint", "Account number."),
        Field("customer_key", "varchar(64)", "Stable surrogate of the account number."),
        Field("first_name", "string", "Given name."),
        Field("last_name", "string", "Family name."),
        Field("email", "string", "Address in lower case. Personal data."),
        Field("country_code", "string", "Two-letter country code."),
        Field("customer_segment", "string", "Segment by lifetime value."),
        Field("total_orders", "bigint", "Distinct orders of any status."),
        Field(
            "lifetime_value",
            "decimal(12,2)",
            "Total of completed orders; null if it is too large for the type.",
        ),
        Field("first_order_date", "date", "Null without orders."),
        Field("last_order_date", "date", "Null without orders."),
        Field("is_active", "boolean", "Whether the account is open."),
    ),
)
