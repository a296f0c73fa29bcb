"""The four monthly feature tables and the datasets derived from them."""
