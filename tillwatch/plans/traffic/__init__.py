"""Historical traffic metrics rebuilt from the archived order and account feeds."""
