"""Read schemas of the landed JSON feeds (Spark DDL).

Leaves are read as STRING and converted by the builders, because the feeds quote numbers
(``"totalWeight":"450"``) and a typed leaf would silently turn such values into null.
Unknown keys are ignored; a missing key reads as null.
"""

MONEY = "struct<shopMoney: struct<amount: string>>"

BULK_ORDERS = f"""
id string, __parentId string, __typename string, name string, number string, confirmationNumber string,
createdAt string, updatedAt string, processedAt string, cancelledAt string, closedAt string,
displayFinancialStatus string, displayFulfillmentStatus string, cancelReason string,
currencyCode string, presentmentCurrencyCode string,
currentTotalPriceSet {MONEY}, currentSubtotalPriceSet {MONEY}, currentTotalDiscountsSet {MONEY},
currentTotalTaxSet {MONEY}, totalPriceSet {MONEY}, subtotalPriceSet {MONEY}, totalDiscountsSet {MONEY},
totalTaxSet {MONEY}, totalShippingPriceSet {MONEY}, totalWeight string,
customer struct<id: string, email: string>, email string, customerLocale string,
customerAcceptsMarketing string, sourceName string, tags array<string>, note string, test string,
registeredSourceUrl string, clientIp string, paymentGatewayNames array<string>,
billingAddress struct<firstName: string, lastName: string, address1: string, city: string, province: string,
  provinceCode: string, country: string, countryCode: string, zip: string, phone: string>,
shippingAddress struct<firstName: string, lastName: string, address1: string, city: string, province: string,
  provinceCode: string, country: string, countryCode: string, zip: string, latitude: string, longitude: string>,
product struct<id: string>, variant struct<id: string, sku: string>, title string, variantTitle string,
vendor string, quantity string, originalUnitPriceSet {MONEY}, totalDiscountSet {MONEY},
isGiftCard string, taxable string, requiresShipping string,
allocationMethod string, targetSelection string, targetType string, value map<string, string>, code string
"""

BULK_REFUNDS = f"""
id string, __parentId string, name string, createdAt string, note string,
lineItem struct<id: string>, quantity string, restockType string, subtotalSet {MONEY}, totalTaxSet {MONEY}
"""

BULK_CATALOG = """
id string, __parentId string, code string, asyncUsageCount string,
discount struct<__typename: string, title: string, status: string, startsAt: string, endsAt: string,
  createdAt: string, updatedAt: string, usageLimit: string, appliesOncePerCustomer: string,
  codes: struct<edges: array<struct<node: struct<code: string, asyncUsageCount: string>>>>,
  customerSelection: struct<__typename: string, allCustomers: string>,
  minimumRequirement: struct<greaterThanOrEqualToSubtotal: struct<amount: string>,
    greaterThanOrEqualToQuantity: string>,
  customerGets: struct<value: map<string, string>>,
  combinesWith: struct<orderDiscounts: string, productDiscounts: string, shippingDiscounts: string>>
"""

BULK_ATTRIBUTES = """
id string, __parentId string, name string, createdAt string,
customAttributes array<struct<key: string, value: string>>
"""

TOUCH = "struct<source: string, medium: string, campaign: string, content: string, term: string, id: string, ad_id: string>"

ATTRIBUTION_CONTEXT = f"""
ctx_id string, ctx_version string, vid string, session_key string, session_start string,
trk_session_landing_page string, trk_session_referrer_host string,
ft {TOUCH}, lt {TOUCH}, ga struct<cid: string, sid: string, sn: string>, click struct<fbclid: string>
"""

REST_ORDER = """
id string, name string, order_number string, confirmation_number string, created_at string, updated_at string,
processed_at string, cancelled_at string, closed_at string, financial_status string, fulfillment_status string,
cancel_reason string, currency string, presentment_currency string, current_total_price string,
current_subtotal_price string, current_total_discounts string, current_total_tax string, total_price string,
subtotal_price string, total_discounts string, total_tax string,
total_shipping_price_set struct<shop_money: struct<amount: string>>, total_weight string,
customer struct<id: string, email: string>, contact_email string, customer_locale string,
buyer_accepts_marketing string, source_name string, tags string, note string, test string,
landing_site string, browser_ip string, payment_gateway_names array<string>, referring_site string, cart_token string,
billing_address struct<first_name: string, last_name: string, address1: string, city: string, province: string,
  province_code: string, country: string, country_code: string, zip: string, phone: string>,
shipping_address struct<first_name: string, last_name: string, address1: string, city: string, province: string,
  province_code: string, country: string, country_code: string, zip: string, latitude: string, longitude: string>,
line_items array<struct<id: string, product_id: string, variant_id: string, sku: string, title: string,
  variant_title: string, name: string, vendor: string, quantity: string, price: string, total_discount: string,
  gift_card: string, taxable: string, requires_shipping: string, fulfillment_status: string>>,
discount_applications array<struct<type: string, code: string, title: string, value: string, value_type: string,
  allocation_method: string, target_type: string, target_selection: string>>,
refunds array<struct<id: string, created_at: string, note: string,
  refund_line_items: array<struct<id: string, line_item_id: string, quantity: string, restock_type: string,
    subtotal: string, total_tax: string,
    line_item: struct<id: string, product_id: string, variant_id: string, sku: string>>>>>
"""

REST_CUSTOMER = """
id string, email string, phone string, first_name string, last_name string, created_at string, updated_at string,
state string, verified_email string, tax_exempt string, accepts_marketing string,
email_marketing_consent struct<state: string>, sms_marketing_consent struct<state: string>,
tags string, currency string, note string,
default_address struct<address1: string, city: string, province: string, province_code: string,
  country: string, country_code: string, zip: string>
"""

REST_PRODUCT = """
id string, title string, handle string, product_type string, vendor string, status string, tags string,
created_at string, updated_at string, published_at string, body_html string,
variants array<struct<id: string, title: string, option1: string, option2: string, option3: string, sku: string,
  price: string, compare_at_price: string, weight: string, weight_unit: string, inventory_quantity: string,
  inventory_management: string, inventory_policy: string, fulfillment_service: string, taxable: string,
  barcode: string, requires_shipping: string, created_at: string, updated_at: string>>
"""

REST_TRANSACTION = """
id string, order_id string, kind string, gateway string, status string, amount string, currency string,
payment_details struct<credit_card_company: string, credit_card_number: string, payment_method_name: string>,
created_at string, processed_at string, error_code string, parent_id string
"""

REST_TRANSACTIONS_DOC = f"transactions array<struct<{REST_TRANSACTION}>>"


def pruned(ddl: str, fields: set[str] | None):
    """The read schema limited to the given top-level fields (all of them when ``fields`` is None).

    Parsing only what a job reads keeps JSON parsing from building unused nested arrays; Spark does
    not prune a schema itself when malformed input must fail the job.
    """
    if fields is None:
        return ddl
    from pyspark.sql.types import StructType, _parse_datatype_string

    return StructType([f for f in _parse_datatype_string(ddl).fields if f.name in fields])


def field_names(ddl: str) -> list[str]:
    """Top-level field names of a DDL schema string."""
    from pyspark.sql.types import _parse_datatype_string

    return [f.name for f in _parse_datatype_string(ddl).fields]
