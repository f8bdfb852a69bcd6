"""Analyses over the shop tables, each a function from :class:`ShopTables` to a DataFrame."""
