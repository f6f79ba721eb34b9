"""Loan default risk: features from seven related tables, cross-validated models, and model blending."""
