"""Call prioritization: select the open items eligible for a call and rank them by expected gain."""
