"""Plans that compose operators into loads and reports."""
