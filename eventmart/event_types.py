"""Event types used by the analyses, as normalized in staging. Other values may also occur."""

VIEW = "view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
