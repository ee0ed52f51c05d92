"""cerrado.plans"""
