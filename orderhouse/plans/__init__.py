"""Plans: the warehouse model, its build job and the analyses over it."""

from orderhouse.plans.model import Warehouse

__all__ = ["Warehouse"]
