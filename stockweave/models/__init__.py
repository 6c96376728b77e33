"""The star schema: store and product dimensions, order facts and daily closing stock."""
