"""The gold layer: nine reports on revenue, waste, expiry and stock, published as views."""
