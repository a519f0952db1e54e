"""Business queries over the shop, store, sales and catalogue data sets."""
