"""Daily prices of sponsor shares and sector funds."""
