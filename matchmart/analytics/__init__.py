"""Analytics tables for the dashboards: standings, form, fixtures, player value and squads."""
