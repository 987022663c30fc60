"""Standard sales reports and named views for SQL users."""
