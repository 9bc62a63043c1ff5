"""Analyses of user activity, growth and sign-up cohorts."""
