"""``DataFrame -> DataFrame`` operators of the warehouse, usable with ``df.transform``."""
