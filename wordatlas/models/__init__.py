"""Models trained on posts: sites, areas, hourly usage profiles, forecasts and topics."""
