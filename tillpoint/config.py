"""Store-wide settings that enter query plans as literals."""

from __future__ import annotations

from dataclasses import dataclass, field

# Payment method codes accepted at checkout, with their display labels, in menu order.
PAYMENT_LABELS: dict[str, str] = {
    "cash": "Cash",
    "mobile_money": "Mobile Money",
    "card": "Card",
}

# Methods settled through the card and mobile-money gateway.
GATEWAY_METHODS: tuple[str, ...] = ("card", "mobile_money")

# Methods that may appear in stored sales; "split" is a legacy code.
STORED_PAYMENT_METHODS: tuple[str, ...] = ("cash", "mobile_money", "card", "split")

# Staff roles and their display labels.
ROLE_LABELS: dict[str, str] = {
    "admin": "Admin",
    "manager": "Manager",
    "cashier": "Cashier",
}

# Screens each role may open, in menu order; any other role gets the cashier's list.
ROLE_VIEWS: dict[str, tuple[str, ...]] = {
    "admin": ("pos", "products", "customers", "users", "inventory", "sales", "reports"),
    "manager": ("pos", "products", "customers", "inventory", "sales", "reports"),
    "cashier": ("pos", "sales"),
}

# Kinds of signed stock movement kept in the stock ledger.
LEDGER_ACTIONS: tuple[str, ...] = ("sale", "restock", "adjustment", "create")

# Back-office request routes.
ADMIN_ROUTES: tuple[str, ...] = (
    "stock_adjust",
    "product_upsert",
    "customer_upsert",
    "user_upsert",
    "product_delete",
    "customer_delete",
    "user_delete",
    "identity_sync",
)

# JavaScript's Number.EPSILON, added before rounding money to cents.
MONEY_EPSILON = 2.220446049250313e-16


@dataclass(frozen=True)
class StoreProfile:
    name: str = "Corner Market POS"
    location: str = "Main Street"
    phone: str = "+233 20 000 0000"


@dataclass(frozen=True)
class StoreConfig:
    """Business constants of the store."""

    tax_rate: float = 0.125
    low_stock_threshold: int = 6
    points_per_ten: int = 1
    session_hours: int = 24
    currency: str = "GHS"
    payment_provider: str = "paygate"
    max_discount_percent: float = 50.0
    walk_in_name: str = "Walk-in Customer"
    fallback_email_domain: str = "checkout.example.com"
    profile: StoreProfile = field(default_factory=StoreProfile)


DEFAULT_CONFIG = StoreConfig()
