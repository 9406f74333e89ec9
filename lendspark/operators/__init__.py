"""Lending business logic, implemented as lazy DataFrame transformations."""
