"""Reports, report trees and exports composed from the operators."""
