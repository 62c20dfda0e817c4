"""Readers for landed CRM exports: JSON file trees and landed-record tables."""
