"""Allocation of shared warehouse stock to stores.

An *MH* is a warehouse. A *pair* is a store-product combination. A *pool* is a warehouse's usable
stock of a product in one expiry bucket. An *edge* connects a pair to a pool that may supply it.
"""
