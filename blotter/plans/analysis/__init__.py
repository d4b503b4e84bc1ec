"""Borough, area and outcome analyses not covered by the dashboards."""
