"""Synthetic loan book generation at any scale, for training environments and load tests."""
