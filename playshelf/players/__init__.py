"""Game ownership and playtime analytics, built from landed inventories and playtime readings."""
