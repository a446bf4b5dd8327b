"""Reports for the dashboards and table browser, built from the silver and golden layers."""
